-- uses: hotels_latest, hotels_parsed
SELECT *
FROM hotels_latest
JOIN (SELECT hotel_id, count(*) AS accepted_cnt FROM hotels_parsed GROUP BY ALL) USING (hotel_id)
