SELECT IATA_CODE, 'duplicate_key' AS issue FROM airports_clean
WHERE IATA_CODE IN (SELECT IATA_CODE FROM airports_clean GROUP BY IATA_CODE HAVING count(*) > 1)
