-- Connected components of legacy ids and profile ids linked through the ID map, with their sizes.
WITH RECURSIVE edges AS (
  SELECT DISTINCT legacy_id AS l, profile_id AS p FROM legacy_users
  WHERE legacy_id IS NOT NULL AND profile_id IS NOT NULL
),
linked AS (SELECT DISTINCT a.l AS a, b.l AS b FROM edges a JOIN edges b ON a.p = b.p),
reach(a, b) AS (
  SELECT a, b FROM linked
  UNION
  SELECT r.a, x.b FROM reach r JOIN linked x ON x.a = r.b
),
labels AS (SELECT a AS legacy_id, min(b) AS cluster_id FROM reach GROUP BY a),
sizes AS (
  SELECT c.cluster_id, count(DISTINCT c.legacy_id) AS legacy_ids, count(DISTINCT e.p) AS profile_ids,
         count(DISTINCT u.userid) AS matched_profiles
  FROM labels c JOIN edges e ON e.l = c.legacy_id
  LEFT JOIN user_profiles u ON u.userid = e.p
  GROUP BY c.cluster_id
)
SELECT c.legacy_id, c.cluster_id, s.legacy_ids, s.profile_ids, s.matched_profiles
FROM labels c JOIN sizes s ON s.cluster_id = c.cluster_id
