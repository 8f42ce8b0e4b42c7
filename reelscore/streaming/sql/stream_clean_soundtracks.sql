SELECT album_id, clean.*
FROM line_documents d JOIN clean_soundtrack_lines clean ON clean.line_no = d.line_no
WHERE album_id IS NOT NULL
QUALIFY d.line_no = max(d.line_no) OVER (PARTITION BY album_id)
