-- Customer records that break a load rule, with every broken rule in order.
WITH flagged AS (
    SELECT customer_id,
           list_filter([
               CASE WHEN name IS NULL OR length(trim(name)) = 0 THEN 'null_name' END,
               CASE WHEN email IS NULL
                      OR length(email) - length(replace(email, '@', '')) <> 1
                      OR starts_with(email, '@') OR ends_with(email, '@')
                      OR contains(email, ' ') THEN 'bad_email' END,
               CASE WHEN country IS NULL THEN 'null_country' END,
               CASE WHEN segment IS NULL THEN 'null_segment' END,
               CASE WHEN signup_date IS NULL THEN 'null_signup' END,
               CASE WHEN age IS NULL OR age < 18 OR age > 100 THEN 'bad_age' END
           ], lambda r: r IS NOT NULL) AS reasons
    FROM shop_customers
)
SELECT customer_id, reasons FROM flagged WHERE len(reasons) > 0
