SELECT *
FROM top_composers
