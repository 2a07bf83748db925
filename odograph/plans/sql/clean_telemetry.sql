-- uses: winning_copies
SELECT * EXCLUDE (received_at) FROM winning_copies
