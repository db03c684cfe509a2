-- uses: unstamped_summary
SELECT
    row_number() OVER (ORDER BY all_cnt DESC, hotel_id)::INTEGER AS place,
    hotel_id, hotel_name, all_cnt, child_cnt, most_popular
FROM unstamped_summary
QUALIFY place <= 20
