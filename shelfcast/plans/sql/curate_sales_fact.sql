SELECT * EXCLUDE (loaded_at) FROM fact
