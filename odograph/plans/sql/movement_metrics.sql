-- uses: segments
SELECT * EXCLUDE (ping_no, date_id) FROM segments
