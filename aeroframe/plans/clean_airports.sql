-- The airport list typed.
SELECT CASE WHEN NOT (airport_id IS NULL OR airport_id = '' OR airport_id = '\N') THEN airport_id END AS airport_id, CASE WHEN NOT (name IS NULL OR name = '' OR name = '\N') THEN name END AS name, CASE WHEN NOT (city IS NULL OR city = '' OR city = '\N') THEN city END AS city, CASE WHEN NOT (country IS NULL OR country = '' OR country = '\N') THEN country END AS country, CASE WHEN NOT (iata IS NULL OR iata = '' OR iata = '\N') THEN iata END AS iata, CASE WHEN NOT (icao IS NULL OR icao = '' OR icao = '\N') THEN icao END AS icao,
       CASE WHEN NOT (latitude IS NULL OR latitude = '' OR latitude = '\N') THEN CASE WHEN regexp_full_match(trim(latitude, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(latitude, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END END AS latitude, CASE WHEN NOT (longitude IS NULL OR longitude = '' OR longitude = '\N') THEN CASE WHEN regexp_full_match(trim(longitude, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(longitude, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END END AS longitude,
       CASE WHEN regexp_full_match(trim(altitude, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?\d+') THEN TRY_CAST(trim(altitude, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS altitude,
       CASE WHEN NOT (timezone IS NULL OR timezone = '' OR timezone = '\N') THEN CASE WHEN regexp_full_match(trim(timezone, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(timezone, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END END AS timezone, CASE WHEN NOT (dst IS NULL OR dst = '' OR dst = '\N') THEN dst END AS dst, CASE WHEN NOT (tz_database_time_zone IS NULL OR tz_database_time_zone = '' OR tz_database_time_zone = '\N') THEN tz_database_time_zone END AS tz_name, CASE WHEN NOT (type IS NULL OR type = '' OR type = '\N') THEN type END AS type, CASE WHEN NOT (source IS NULL OR source = '' OR source = '\N') THEN source END AS source
FROM airports
