"""Reference implementations of selected corpus queries, in plain DuckDB SQL over the same tables."""

NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), letters AS (
    SELECT page_id, place // 5 AS letter, sum(bits[place + 1]::INT << (4 - place % 5))::INT AS digit
    FROM payloads, range(160) AS places(place)
    GROUP BY ALL
), digests AS (
    SELECT page_id, string_agg('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[digit + 1], '' ORDER BY letter) AS payload_digest
    FROM letters
    GROUP BY page_id
)
SELECT page_id, payload_bytes, payload_digest, if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to, coalesce(nullif(replace(url, ' ', '%20'), ''), 'about:blank') AS url
FROM payloads JOIN digests USING (page_id)
"""

# Expects a ``turns`` table with the same schema as ``conversations``.
CONVERSATION_DIGESTS_SQL = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns
), counted AS (
    SELECT *, len(regexp_extract_all(text, '<\|(im_start|im_end|endoftext)\|>')) AS controls FROM filled
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss,
        sum(length('<|im_start|><|im_end|>' || role || text) + 2 + 4 * controls)::BIGINT AS formatted_chars,
        count(*) FILTER (controls > 0) AS escaped_turns
    FROM counted GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    formatted_chars, escaped_turns
FROM joined
"""

_ASSIGNMENT_SQL = """, assigned_{n} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centroids_{n} USING (place)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_MEANS_SQL = """, centroids_{after} AS MATERIALIZED (
    SELECT cluster, place, coalesce(floor(sum(x) / count(x))::BIGINT, centre) AS centre
    FROM centroids_{n} LEFT JOIN (SELECT * FROM assigned_{n} JOIN components USING (vec_id)) USING (cluster, place)
    GROUP BY cluster, place, centre
)"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), centroids_0 AS MATERIALIZED (
    SELECT (dense_rank() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, place, x AS centre
    FROM components
    QUALIFY cluster < 16
){"".join((_ASSIGNMENT_SQL + _MEANS_SQL).format(n=n, after=n + 1) for n in range(3))}{_ASSIGNMENT_SQL.format(n=3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_3 GROUP BY cluster
) USING (cluster)
"""

WORD_OCCURRENCES_SQL = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+'
)) AS word
FROM documents
"""

# Expects an ``occurrences`` table with one row per occurrence of a ``word``.
SPELLING_VARIANTS_SQL = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS MATERIALIZED (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS most, first(other ORDER BY n DESC, other) AS other
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, if(most >= 2 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(most >= 2 * n, most, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
