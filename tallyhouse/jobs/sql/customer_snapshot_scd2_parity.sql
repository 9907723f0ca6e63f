-- uses: customer_sightings
SELECT * EXCLUDE (texts, numbers), (
    SELECT max(later.start_date)
    FROM customer_sightings later
    WHERE later.c_customer_sk = version.c_customer_sk AND later.start_date > version.start_date AND (
        later.numbers != version.numbers
        OR list_bool_or([pair[1] != pair[2] FOR pair IN list_zip(later.texts, version.texts)])
    )
) AS end_date
FROM customer_sightings version
WHERE list_count(texts) < len(texts) OR NOT EXISTS (
    SELECT * FROM customer_sightings earlier
    WHERE earlier.c_customer_sk = version.c_customer_sk AND earlier.start_date < version.start_date
        AND (earlier.texts, earlier.numbers) IS NOT DISTINCT FROM (version.texts, version.numbers)
)
