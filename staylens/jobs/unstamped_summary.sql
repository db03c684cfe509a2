-- uses: summary_backfill_years
-- The main job's summary of 2016, without the run's time.
SELECT * EXCLUDE (folder_year) FROM summary_backfill_years WHERE folder_year = 2016
