WITH cells AS (
    SELECT attribute, segment, total_users, unnest([1, 0]) AS outcome,
           unnest([completed, total_users - completed]) AS observed
    FROM kyc_completion_by_segment
), margins AS (
    SELECT *, total_users * sum(observed) OVER (PARTITION BY attribute, outcome)
              / sum(observed) OVER (PARTITION BY attribute) AS expected
    FROM cells
), tests AS (
    SELECT attribute, sum(observed)::BIGINT AS user_count,
           (count(DISTINCT segment) - 1)::INT AS degrees_of_freedom,
           if(degrees_of_freedom > 0 AND min(expected) > 0,
              sum((observed - expected) ** 2 / expected), NULL) AS chi_square
    FROM margins GROUP BY 1
)
SELECT *,
       CASE WHEN chi_square = 0 THEN 1
            WHEN chi_square > 0 THEN greatest(1e-6, 1 - list_sum([
                exp((degrees_of_freedom / 2 + n) * ln(chi_square / 2) - chi_square / 2
                    - lgamma(degrees_of_freedom / 2 + n + 1))
                FOR n IN range(200 + chi_square::BIGINT)]))
       END AS p_value
FROM tests
