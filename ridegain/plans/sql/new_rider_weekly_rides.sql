-- uses: segment_weeks
SELECT * FROM segment_weeks WHERE user_type <> 'pre-existing-user'
