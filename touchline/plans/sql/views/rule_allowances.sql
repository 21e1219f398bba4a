-- The integer entries of each readable rules file; of repeated keys, the last.
WITH files AS (
    SELECT rule_set, if(json_valid(rules_json), rules_json, '{}') AS rules FROM bonus_rules
), sections AS (
    SELECT rule_set, section.key AS size_key, section.value AS entries, section.type
    FROM files, json_each(rules) section
    QUALIFY row_number() OVER (PARTITION BY rule_set, section.key ORDER BY section.id DESC) = 1
), entries AS (
    SELECT rule_set, size_key, entry.key AS bonus, entry.value::VARCHAR AS written
    FROM sections, json_each(entries) entry
    WHERE sections.type = 'OBJECT' AND regexp_full_match(size_key, '(0|[1-9][0-9]{0,8})_players')
    QUALIFY row_number() OVER (PARTITION BY rule_set, size_key, entry.key ORDER BY entry.id DESC) = 1
)
SELECT rule_set, try_cast(split_part(size_key, '_', 1) AS BIGINT) AS nb_players, bonus,
    try_cast(written AS BIGINT) AS allowance
FROM entries
WHERE regexp_full_match(written, '-?[0-9]+') AND allowance IS NOT NULL
