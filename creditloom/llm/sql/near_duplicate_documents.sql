-- Every pair of documents that share a word pair is compared, so this suits small tables only.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, IF(len(words) < 2, words, list_distinct(
        list_transform(list_zip(words, words[2:], true), lambda pair: pair[1] || ' ' || pair[2])
    )) AS shingles
    FROM words
),
postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, a.n, b.doc_id, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
