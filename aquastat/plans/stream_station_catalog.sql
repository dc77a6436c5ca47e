SELECT station, count(*) AS n_lines, arg_min(waterbody_type, CASE WHEN waterbody_type IS NOT NULL THEN row_id END) AS waterbody_type,
       max(loaded_at) AS last_loaded_at
FROM samples GROUP BY station
