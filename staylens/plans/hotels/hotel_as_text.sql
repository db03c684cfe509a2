-- uses: hotels_latest
WITH spelled AS (
    SELECT *, list_transform([longitude, latitude], lambda x: CASE
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
        WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
        ELSE regexp_replace(list_filter(
            list_transform(range(1, 17), lambda places: printf('%.' || places || 'e', x)),
            lambda text: text::DOUBLE = x
        )[1], 'e\+?(-?)0*', 'E\1')
    END) AS coordinates
    FROM hotels_latest
)
SELECT hotel_id, printf(
    'HotelData{id=%d, name=''%s'', country=''%s'', city=''%s'', address=''%s'', '
    || 'longitude=%s, latitude=%s, geoHash=''%s''}',
    hotel_id, name, country, city, address, coordinates[1], coordinates[2], geohash
) AS hotel_text
FROM spelled
