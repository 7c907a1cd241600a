-- The round trip changes nothing.
SELECT * FROM break_resolutions
