WITH RECURSIVE identifiers AS (
    SELECT DISTINCT c_customer_sk, kind,
        translate(trim(written, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS identifier
    FROM customer_extracts UNPIVOT (written FOR kind IN (c_email_address, c_login))
    WHERE identifier != ''
), links AS (
    SELECT DISTINCT a.c_customer_sk AS one, b.c_customer_sk AS other
    FROM identifiers a JOIN identifiers b USING (kind, identifier)
), reachable(c_customer_sk, member) AS (
    SELECT c_customer_sk, c_customer_sk FROM customer_extracts
    UNION
    SELECT c_customer_sk, other FROM reachable JOIN links ON member = one
)
SELECT c_customer_sk, min(member) AS group_sk, count(*) AS group_size FROM reachable GROUP BY ALL
