WITH gone_hits AS (SELECT * FROM hits WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT id FROM album_catalog)),
gone_documents AS (SELECT * FROM soundtracks_raw WHERE album_id NOT IN (SELECT id FROM album_catalog)),
left_terms AS (SELECT search_term FROM hits ANTI JOIN gone_hits USING (seq) WHERE search_term IS NOT NULL),
per_album AS (
    SELECT album_id, count(*) AS removed_hits,
           count(DISTINCT search_term) FILTER (search_term <> '' AND search_term NOT IN (FROM left_terms)) AS reopened
    FROM gone_hits
    GROUP BY album_id
)
SELECT album_id, coalesce(removed_hits, 0) AS removed_hits, gone_documents.album_id IS NOT NULL AS had_document,
       movie_title, note, coalesce(reopened, 0) AS reopened_titles
FROM per_album FULL JOIN gone_documents USING (album_id)
