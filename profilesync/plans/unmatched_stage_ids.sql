-- Stage ids of users' latest program B applications missing from the catalogue.
SELECT stage AS funnel_id, count(*) AS n_users
FROM (
  SELECT "user".onlineUserId AS external_id, funnel AS stage,
         row_number() OVER (PARTITION BY "user".onlineUserId
                            ORDER BY updatedAt DESC NULLS FIRST, funnel DESC NULLS LAST) AS rn
  FROM applications_b
  WHERE "user".onlineUserId IS NOT NULL
) r
WHERE rn = 1 AND stage IS NOT NULL AND stage NOT IN (SELECT _id FROM stages)
GROUP BY stage
