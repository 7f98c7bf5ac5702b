-- with: imported_users
SELECT file_path, user_text AS line FROM imported_users
