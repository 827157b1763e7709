-- By cuts rather than flows, which is practical for a few regions only. The spare people of any set
-- of regions, those above one a cell, must fit into the groups where the set has hidden cells.
-- with: two_way_suppression
WITH hidden AS (
    SELECT s.* EXCLUDE (claimant_count), count(DISTINCT ssn_id) AS true_count,
           1 << (dense_rank() OVER (PARTITION BY s.week_end_date ORDER BY s.region) - 1)
               AS region_bit
    FROM two_way_suppression s
    JOIN regular_claims c
        ON c.week_end_date = s.week_end_date AND c.region = s.region
        AND c.naics_maj_code_rv IS NOT DISTINCT FROM s.naics_maj_code_rv
    WHERE hidden_round IS NOT NULL AND classified
    GROUP BY s.week_end_date, s.region, s.naics_maj_code_rv, hidden_round
),
region_sets AS (
    SELECT week_end_date, unnest(range(2 * max(region_bit))) AS chosen FROM hidden GROUP BY 1
),
per_group AS (
    SELECT week_end_date, chosen, naics_maj_code_rv AS code,
           count(*) FILTER ((chosen & region_bit) > 0) AS cells_inside,
           count(*) - cells_inside AS cells_outside,
           sum(if((chosen & region_bit) = 0, true_count - 1, 0)) AS spare_outside
    FROM hidden
    JOIN region_sets USING (week_end_date)
    GROUP BY week_end_date, chosen, code
),
cuts AS (
    SELECT *,
           sum(if(cells_inside > 0, spare_outside, 0)) OVER whole
               - if(cells_inside > 0, spare_outside, 0) AS other_spare,
           sum(if(cells_inside > 0, cells_outside, 0)) OVER whole
               - if(cells_inside > 0, cells_outside, 0) AS other_cells
    FROM per_group
    WINDOW whole AS (PARTITION BY week_end_date, chosen)
),
paired AS (
    SELECT h.*, other_spare, other_cells, spare_outside, (chosen & region_bit) = 0 AS is_outside,
           NOT is_outside AND cells_inside = 1 AS is_only_link
    FROM hidden h
    JOIN cuts c ON c.week_end_date = h.week_end_date AND code IS NOT DISTINCT FROM naics_maj_code_rv
)
SELECT week_end_date, region, naics_maj_code_rv, hidden_round, true_count,
       greatest(true_count - min(other_spare) FILTER (is_only_link), 1)::BIGINT AS lowest_count,
       (1 + min(other_spare + spare_outside) FILTER (is_outside))::BIGINT AS highest_count,
       lowest_count = highest_count AS recoverable,
       bool_or(is_only_link AND other_cells = 0) AS by_sums_alone
FROM paired
GROUP BY week_end_date, region, naics_maj_code_rv, hidden_round, true_count
