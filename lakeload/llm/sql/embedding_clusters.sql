WITH RECURSIVE usable AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS turn
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS (
    SELECT vec_id, turn, unnest(range(64)) AS axis,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
), centroids AS (
    SELECT 0 AS moves, turn::INT AS cluster, axis, x AS c FROM components WHERE turn < 40
    UNION ALL
    SELECT moves + 1, cluster, axis, coalesce(mean, c)
    FROM centroids LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN (
            SELECT vec_id, arg_min(cluster, (distance, cluster)) AS cluster
            FROM (
                SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
                FROM components JOIN centroids USING (axis)
                GROUP BY ALL
            )
            GROUP BY vec_id
        ) USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, axis)
    WHERE moves < 5
), members AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids USING (axis)
    WHERE moves = 5
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids
    WHERE moves = 5
    GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members JOIN digests USING (cluster)
