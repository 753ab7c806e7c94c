SELECT hub_id, dataset_id, version, published_at
FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                   ORDER BY published_at DESC, version DESC) AS rn
      FROM published_versions)
WHERE rn = 1
