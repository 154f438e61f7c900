-- The archive read back equals the raw feed.
SELECT * FROM pitch_feed
