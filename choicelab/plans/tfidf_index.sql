-- TF-IDF postings of the search corpus, L2-normalised per document.
WITH docs AS (SELECT doc_id, lower(coalesce(title, '') || ' ' || coalesce(body, '')) AS t FROM search_docs),
toks AS (SELECT doc_id, unnest(regexp_extract_all(t, '[\p{L}\p{N}_]{2,}')) AS term FROM docs),
tf AS (SELECT doc_id, term, count(*) AS tf FROM toks
       WHERE term NOT IN ('the', 'a', 'of', 'and', 'to', 'in', 'is', 'for', 'with', 'on', 'that', 'by', 'as', 'are')
       GROUP BY ALL),
idf AS (SELECT term, ln((1 + (SELECT count(*) FROM search_docs)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY term),
w AS (SELECT doc_id, term, tf * idf AS w FROM tf JOIN idf USING (term)),
post AS (SELECT term, doc_id, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w)
SELECT term, doc_id, weight FROM post
