-- uses: screened_weather
SELECT msg_partition, msg_offset, reason, value_bytes FROM screened_weather WHERE reason IS NOT NULL
