SELECT Composer, count(*) AS count
FROM mentioned_composers
GROUP BY Composer
