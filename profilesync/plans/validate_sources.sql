-- Violating rows per table and check.
SELECT 'event_log_a' AS table_name, 'row_count' AS check_name, count(*) AS violations FROM event_log_a
UNION ALL SELECT 'event_log_a', 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM event_log_a
UNION ALL SELECT 'event_log_a', 'bad_properties', count(*) FILTER (WHERE event_properties IS NULL OR CASE WHEN json_valid(event_properties) THEN json_type(event_properties) <> 'OBJECT' ELSE true END) FROM event_log_a
UNION ALL SELECT 'event_log_b', 'row_count', count(*) FROM event_log_b
UNION ALL SELECT 'event_log_b', 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM event_log_b
UNION ALL SELECT 'event_log_b', 'bad_properties', count(*) FILTER (WHERE event_properties IS NULL OR CASE WHEN json_valid(event_properties) THEN json_type(event_properties) <> 'OBJECT' ELSE true END) FROM event_log_b
UNION ALL SELECT 'applications_a', 'row_count', count(*) FROM applications_a
UNION ALL SELECT 'applications_a', 'null_user', count(*) FILTER (WHERE "user" IS NULL OR "user".onlineUserId IS NULL) FROM applications_a
UNION ALL SELECT 'applications_a', 'null_updated_at', count(*) FILTER (WHERE updatedAt IS NULL) FROM applications_a
UNION ALL SELECT 'applications_b', 'row_count', count(*) FROM applications_b
UNION ALL SELECT 'applications_b', 'null_user', count(*) FILTER (WHERE "user" IS NULL OR "user".onlineUserId IS NULL) FROM applications_b
UNION ALL SELECT 'applications_b', 'null_updated_at', count(*) FILTER (WHERE updatedAt IS NULL) FROM applications_b
UNION ALL SELECT 'enrolments_a', 'row_count', count(*) FROM enrolments_a
UNION ALL SELECT 'enrolments_a', 'null_user', count(*) FILTER (WHERE online_user_id IS NULL) FROM enrolments_a
UNION ALL SELECT 'enrolments_a', 'bad_round', count(*) FILTER (WHERE round_start_date IS NULL OR round_end_date IS NULL OR round_end_date <= round_start_date) FROM enrolments_a
UNION ALL SELECT 'enrolments_b', 'row_count', count(*) FROM enrolments_b
UNION ALL SELECT 'enrolments_b', 'null_user', count(*) FILTER (WHERE online_user_id IS NULL) FROM enrolments_b
UNION ALL SELECT 'enrolments_b', 'bad_round', count(*) FILTER (WHERE round_start_date IS NULL OR round_end_date IS NULL OR round_end_date <= round_start_date) FROM enrolments_b
UNION ALL SELECT 'card_registry', 'row_count', count(*) FROM card_registry
UNION ALL SELECT 'card_registry', 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM card_registry
UNION ALL SELECT 'accounts', 'row_count', count(*) FROM accounts
UNION ALL SELECT 'stages', 'row_count', count(*) FROM stages
UNION ALL SELECT 'send_log', 'row_count', count(*) FROM send_log
UNION ALL SELECT 'profile_extract', 'row_count', count(*) FROM profile_extract
UNION ALL SELECT 'profile_extract', 'no_identifier', count(*) FILTER (WHERE nullif(trim(CASE WHEN email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE email END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') IS NULL AND nullif(trim(CASE WHEN external_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE external_id END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') IS NULL) FROM profile_extract
UNION ALL SELECT 'accounts', 'duplicate_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT _id, count(*) AS n FROM accounts GROUP BY _id HAVING count(*) > 1) d
UNION ALL SELECT 'stages', 'duplicate_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT _id, count(*) AS n FROM stages GROUP BY _id HAVING count(*) > 1) d
UNION ALL SELECT 'applications_a', 'duplicate_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT _id, count(*) AS n FROM applications_a GROUP BY _id HAVING count(*) > 1) d
UNION ALL SELECT 'applications_b', 'duplicate_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT _id, count(*) AS n FROM applications_b GROUP BY _id HAVING count(*) > 1) d
UNION ALL SELECT 'card_registry', 'duplicate_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT _id, count(*) AS n FROM card_registry GROUP BY _id HAVING count(*) > 1) d
