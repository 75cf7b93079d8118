SELECT d.*, segment, acquisition_channel, industry
FROM fact_deals d LEFT JOIN dim_account a ON a.account_id = d.account_id
