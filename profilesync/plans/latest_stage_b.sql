-- Program B: named stage of each user's latest application as JSON text.
SELECT external_id,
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
  WHERE rn = 1
