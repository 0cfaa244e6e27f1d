-- uses: response_lines
SELECT * EXCLUDE (origin, received_at) FROM response_lines WHERE origin = 'list'
