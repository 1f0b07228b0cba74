-- Three rounds of k-means in whole numbers, measuring every vector against every centroid.
WITH RECURSIVE vectors AS (
  SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
  FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
  (SELECT 0 AS moves, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster, vector AS centroid
   FROM vectors QUALIFY cluster < 16)
  UNION ALL
  SELECT moves + 1, cluster, CASE WHEN members IS NULL THEN centroid
    ELSE [floor(list_sum([member[i] FOR member IN members]) / len(members))::BIGINT FOR i IN range(1, 65)] END
  FROM centroids LEFT JOIN (
    SELECT cluster, list(vector) AS members
    FROM (
      SELECT cluster, vector,
        list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)]) AS gap
      FROM vectors, centroids QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY gap, cluster) = 1)
    GROUP BY cluster) USING (cluster)
  WHERE moves < 3
), assigned AS (
  SELECT vec_id, cluster, centroid,
    list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
  FROM vectors, centroids WHERE moves = 3
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
  (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
