-- Every company's volume on the latest day against its mean.
SELECT * EXCLUDE (total, is_latest) FROM $volume_multiples WHERE is_latest
