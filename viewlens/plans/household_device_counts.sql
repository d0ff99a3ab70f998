-- Device rows and distinct devices per household.
SELECT household_id, count(*) AS device_rows, count(DISTINCT device_id) AS distinct_devices
FROM (SELECT DISTINCT device_id, dma, household_id, zipcode FROM devices)
WHERE household_id IS NOT NULL GROUP BY household_id
