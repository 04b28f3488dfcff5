WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS (
  SELECT DISTINCT doc_id,
         string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM placed QUALIFY place = 0 OR place + 5 <= n_words),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
links AS (
  SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
  GROUP BY a, b, one.n_shingles, other.n_shingles
  HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))),
reachable(doc_id, other_id) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON other_id = a)
SELECT doc_id, coalesce(min(n_shingles), 0) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id) GROUP BY doc_id
