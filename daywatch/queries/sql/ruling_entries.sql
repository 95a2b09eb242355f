SELECT file_name, department AS owner_department, confidential
FROM file_catalog
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY confidential DESC, entry_id DESC) = 1
