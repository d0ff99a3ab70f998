-- Every device with all markets of its household.
SELECT DISTINCT a.device_id, b.dma
FROM (SELECT DISTINCT device_id, household_id FROM devices WHERE household_id IS NOT NULL) a
JOIN (SELECT DISTINCT household_id, dma FROM devices WHERE household_id IS NOT NULL AND dma IS NOT NULL) b
  ON a.household_id = b.household_id
