-- Distinct (device, market, household, zip code) rows.
SELECT DISTINCT device_id, dma, household_id, zipcode FROM devices
