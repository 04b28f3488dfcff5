WITH texts AS (
  SELECT *, octet_length(content) AS n_bytes FROM (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents)),
strings AS (
  SELECT doc_id, first_byte, content[first_byte:first_byte + 49] AS string
  FROM (SELECT doc_id, content, unnest(range(1, n_bytes - 48)) AS first_byte FROM texts)),
repeats AS (SELECT doc_id, first_byte FROM strings QUALIFY doc_id > min(doc_id) OVER (PARTITION BY string)),
-- What stays is the gap before each repeat, and that before the end of the text.
gaps AS (
  SELECT doc_id, first_byte AS gap_end,
         lag(first_byte + 50, 1, 1) OVER (PARTITION BY doc_id ORDER BY first_byte) AS gap_start
  FROM (FROM repeats UNION ALL SELECT doc_id, n_bytes + 1 FROM texts)),
rests AS (
  SELECT doc_id, n_bytes,
         count(*) FILTER (gap_end <= n_bytes AND (gap_start < gap_end OR gap_start = 1)) AS n_spans,
         unhex(string_agg(if(gap_start < gap_end, hex(content[gap_start:gap_end - 1]), ''), '' ORDER BY gap_end)) AS kept
  FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id, n_bytes)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM rests
