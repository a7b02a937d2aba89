-- Users per program and latest stage name.
SELECT program, funnel_name, count(*) AS n_users FROM (
  SELECT 'kdt' AS program, json_extract_string(kdt_funnel_stage, '$.funnel_name') AS funnel_name FROM (SELECT external_id,
         CASE WHEN stage IS NOT NULL AND updatedAt IS NOT NULL THEN
           '{"funnel_name":' || CAST(to_json(stage) AS VARCHAR) || ',"funnel_updated_at":"'
           || strftime(timezone('UTC', timezone('Asia/Seoul', updatedAt)), '%Y-%m-%dT%H:%M:%SZ') || '"}'
         ELSE '{}' END AS kdt_funnel_stage
  FROM (
    SELECT "user".onlineUserId AS external_id, funnel.title AS stage, updatedAt,
           row_number() OVER (PARTITION BY "user".onlineUserId
                              ORDER BY updatedAt DESC NULLS FIRST, funnel.title DESC NULLS LAST) AS rn
    FROM applications_a
    WHERE "user".onlineUserId IS NOT NULL
  ) r
  WHERE rn = 1) a
  UNION ALL
  SELECT 'hh' AS program, json_extract_string(hh_funnel_stage, '$.funnel_name') AS funnel_name FROM (SELECT external_id,
         CASE WHEN s.name IS NOT NULL AND updatedAt IS NOT NULL THEN
           '{"funnel_name":' || CAST(to_json(s.name) AS VARCHAR) || ',"funnel_updated_at":"'
           || strftime(timezone('UTC', timezone('Asia/Seoul', updatedAt)), '%Y-%m-%dT%H:%M:%SZ') || '"}'
         ELSE '{}' END AS hh_funnel_stage
  FROM (
    SELECT "user".onlineUserId AS external_id, funnel AS stage, updatedAt,
           row_number() OVER (PARTITION BY "user".onlineUserId
                              ORDER BY updatedAt DESC NULLS FIRST, funnel DESC NULLS LAST) AS rn
    FROM applications_b
    WHERE "user".onlineUserId IS NOT NULL
  ) r
  LEFT JOIN stages s ON s._id = r.stage
  WHERE rn = 1) b
) x
GROUP BY program, funnel_name
