-- uses: screened_hotels
SELECT msg_partition, msg_offset, reason, value_bytes FROM screened_hotels WHERE reason IS NOT NULL
