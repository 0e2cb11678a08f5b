SELECT archive_id, expected_md5, md5(content) AS actual_md5, octet_length(content) AS size_bytes,
       CASE WHEN content IS NULL THEN 'missing' WHEN expected_md5 IS NULL THEN 'unlisted'
            WHEN md5(content) = expected_md5 THEN 'ok' ELSE 'mismatch' END AS status
FROM archive_manifest FULL JOIN house_archives USING (archive_id)
