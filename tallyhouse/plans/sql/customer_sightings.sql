-- The extract rows that count, with the two lists of values by which they are compared.
SELECT c_salutation, c_preferred_cust_flag, c_first_sales_date_sk, c_customer_sk, c_login, c_current_cdemo_sk,
    c_first_name, c_current_hdemo_sk, c_current_addr_sk, c_last_name, c_customer_id, c_last_review_date_sk,
    c_birth_month, c_birth_country, c_birth_year, c_birth_day, c_email_address, c_first_shipto_date_sk,
    extract_date::TIMESTAMP AS start_date,
    [
        c_salutation, c_preferred_cust_flag, c_login, c_first_name, c_last_name, c_customer_id, c_birth_country,
        c_email_address, c_current_addr_sk::VARCHAR
    ] AS texts,
    [coalesce(number, 0) FOR number IN [
        c_first_sales_date_sk, c_current_cdemo_sk, c_current_hdemo_sk, c_last_review_date_sk, c_birth_month,
        c_birth_year, c_birth_day, c_first_shipto_date_sk
    ]] AS numbers
FROM (SELECT DISTINCT * FROM customer_extracts)
QUALIFY count(*) OVER (PARTITION BY c_customer_sk, extract_date) = 1
