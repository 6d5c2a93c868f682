SELECT CAST(AIRPORT_ID AS VARCHAR) AS AIRPORT_ID, IDENT, TYPE, AIRPORT, ELEVATION_FT, CONTINENT, COUNTRY, STATE, CITY,
  IATA_CODE, COORDINATES
FROM airports_clean
