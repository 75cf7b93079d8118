SELECT *,
       (SELECT count(*) FROM fact_product_events WHERE event_date_sk = date_sk) AS event_count,
       (SELECT count(*) FROM fact_deals WHERE created_date_sk = date_sk) AS deals_created,
       (SELECT count(*) FROM dim_account WHERE account_created_date_sk = date_sk)
           AS accounts_created
FROM dim_date
