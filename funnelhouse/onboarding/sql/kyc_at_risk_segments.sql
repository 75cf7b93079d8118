SELECT *, row_number() OVER (ORDER BY completion_rate, attribute, segment)::INT AS place
FROM kyc_completion_by_segment WHERE attribute <> 'os' QUALIFY place <= 5
