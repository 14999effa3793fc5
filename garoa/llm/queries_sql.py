"""DuckDB equivalents of the queries that can be fully expressed in SQL."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, words
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + runs.size)) AS place
    FROM runs JOIN windows ON phrase = words[start:start + runs.size - 1]
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

BENCHMARK_NEIGHBOURS_SQL = f"""
WITH uses AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_WORDS_SQL}) AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS all_docs, sum(tf) AS all_terms FROM uses
), weights AS (
    SELECT term, floor(1000 * ln((2 * all_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM uses, corpus GROUP BY term, all_docs
), norms AS (
    SELECT doc_id, 10 + 90 * sum(tf) * all_docs // all_terms AS norm
    FROM uses, corpus GROUP BY doc_id, all_docs, all_terms
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark)
    JOIN uses USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

_ASSIGN_CLUSTERS_SQL = """
assigned_{n} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centroids_{n} USING (dimension) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_UPDATE_CENTROIDS_SQL = """
centroids_{following} AS MATERIALIZED (
    SELECT cluster, dimension, coalesce(mean, centre) AS centre
    FROM centroids_{n} LEFT JOIN (
        SELECT cluster, dimension, floor(sum(x) / count(*))::BIGINT AS mean
        FROM assigned_{n} JOIN components USING (vec_id) GROUP BY ALL
    ) USING (cluster, dimension)
)"""
_ITERATIONS_SQL = ",".join(
    f"{_ASSIGN_CLUSTERS_SQL},{_UPDATE_CENTROIDS_SQL}".format(n=n, following=n + 1)
    for n in range(10)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH kept AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS draw
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS MATERIALIZED (
    SELECT vec_id, draw, unnest(range(64)) AS dimension,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
), centroids_0 AS (
    SELECT draw::INT AS cluster, dimension, x AS centre FROM components WHERE draw < 8
), {_ITERATIONS_SQL}, {_ASSIGN_CLUSTERS_SQL.format(n=10)}, digests AS (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY dimension)) AS centroid_sha256
    FROM centroids_10 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_10 JOIN digests USING (cluster)
"""
