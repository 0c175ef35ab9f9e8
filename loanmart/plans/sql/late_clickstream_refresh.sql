-- uses: application_clickstream, refreshed_application_clickstream
SELECT changed.*, earlier.clickstream_snapshot_date AS previous_clickstream_date
FROM (FROM refreshed_application_clickstream EXCEPT FROM application_clickstream) changed
JOIN application_clickstream earlier
    ON earlier.loan_id IS NOT DISTINCT FROM changed.loan_id AND earlier.snapshot_date = changed.snapshot_date
