-- uses: document_words
WITH placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM document_words),
windows AS (
  SELECT *, string_agg(word, ' ') OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
  FROM placed),
judged AS (
  SELECT *, place + 12 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows),
covered AS (
  SELECT *, bool_or(is_repeat) OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS goes
  FROM judged)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
