SELECT DISTINCT Composer
FROM mentioned_composers
