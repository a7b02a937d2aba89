-- Program A: stage of each user's latest application as JSON text.
SELECT external_id,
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
  WHERE rn = 1
