"""End-to-end jobs with the default parameters: each named query is a
function of a Spark session and the folder that holds the line tables."""
