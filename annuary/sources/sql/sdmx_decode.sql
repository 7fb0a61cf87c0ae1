-- uses: cube_observations
SELECT payload_id, obs_key, area, time_period, assignments AS codes, value FROM cube_observations
