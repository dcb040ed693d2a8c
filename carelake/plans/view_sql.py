"""SQL of the four analytical views, for catalogs that keep views as text.

Such a view reads the stored tables anew each time: it follows every load, the high-cost
threshold included.
"""

from __future__ import annotations

from carelake import schemas


def _quotient(hundredths: str, divisor: str, dtype: str) -> str:
    """SQL of a ratio rounded once, half away from zero, to 2 places; null for a zero divisor."""
    n = f"CAST({hundredths} AS DECIMAL(30,0))"
    d = f"nullif({divisor}, 0)"
    size = f"((abs({n}) * 2 + {d}) div ({d} * 2))"
    return f"CAST(CASE WHEN {n} < 0 THEN -{size} ELSE {size} END * 0.01BD AS {dtype})"


def view_queries(database: str) -> dict[str, str]:
    """SQL of each analytical view over the stored tables of `database`."""
    summary, patients = f"{database}.kpi_monthly_summary", f"{database}.dim_patients"
    encounters = f"{database}.fact_encounters"
    readmitted = "CAST(readmitted_30d AS INT)"
    return {
        "vw_denial_trend": f"""
            SELECT month, total_claims, denial_count,
                   CAST(denial_rate_pct * 100 AS DECIMAL(6,2)) AS denial_rate_pct,
                   total_billed, total_approved,
                   CAST(total_billed - total_approved AS DECIMAL(23,2)) AS revenue_gap
            FROM {summary}
            ORDER BY month""",
        "vw_readmission_by_dept": f"""
            SELECT department, count(*) AS total_encounters, sum({readmitted}) AS readmissions,
                   {_quotient(f"sum({readmitted}) * 10000", "count(readmitted_30d)", "DECIMAL(5,2)")}
                       AS readmission_rate_pct,
                   {_quotient("sum(length_of_stay) * 100", "count(length_of_stay)", "DECIMAL(12,2)")} AS avg_los,
                   {_quotient("sum(cost_per_encounter) * 100", "count(cost_per_encounter)", "DECIMAL(12,2)")}
                       AS avg_cost
            FROM {encounters}
            GROUP BY department
            ORDER BY readmission_rate_pct DESC NULLS FIRST, department ASC NULLS LAST""",
        # Encounters are summed per patient first, so a frequent patient joins as one row.
        "vw_engagement_by_payer": f"""
            WITH per_patient AS (
                SELECT patient_id, count(*) AS visits,
                       sum(length_of_stay) AS days, count(length_of_stay) AS stays,
                       sum(cost_per_encounter) AS cost, count(cost_per_encounter) AS costed,
                       sum({readmitted}) AS readmissions
                FROM {encounters}
                WHERE patient_id IS NOT NULL
                GROUP BY patient_id)
            SELECT payer_type, count(*) AS unique_patients, sum(visits) AS total_encounters,
                   {_quotient("sum(days) * 100", "sum(stays)", "DECIMAL(12,2)")} AS avg_los,
                   CAST(sum(cost) AS {schemas.MONEY_TOTAL.simpleString()}) AS total_cost,
                   {_quotient("sum(cost) * 100", "sum(costed)", "DECIMAL(12,2)")} AS avg_cost_per_encounter,
                   sum(readmissions) AS total_readmissions
            FROM per_patient JOIN {patients} USING (patient_id)
            GROUP BY payer_type
            ORDER BY total_cost DESC NULLS FIRST, payer_type ASC NULLS LAST""",
        # The exact 90th percentile from counts per cent: ranges of 2^20 cents first, then the
        # cents of the one or two ranges that hold the wanted ranks.
        "vw_high_cost_encounters": f"""
            WITH cents AS (
                SELECT CAST(cost_per_encounter * 100 AS BIGINT) AS cent, count(*) AS n
                FROM {encounters}
                WHERE cost_per_encounter IS NOT NULL
                GROUP BY 1),
            ranges AS (
                SELECT shiftright(cent, 20) AS part, sum(n) AS n FROM cents GROUP BY 1),
            started AS (
                SELECT part, n, sum(n) OVER (ORDER BY part) - n AS start FROM ranges),
            wanted AS (
                SELECT 0.9D * CAST(sum(n) - 1 AS DOUBLE) AS place FROM ranges),
            near AS (
                SELECT part, start FROM started
                WHERE start <= ceil((SELECT place FROM wanted))
                  AND start + n > floor((SELECT place FROM wanted))),
            placed AS (
                SELECT cent / 100D AS cost, n,
                       start + sum(n) OVER (PARTITION BY part ORDER BY cent) - n AS start
                FROM cents JOIN near ON shiftright(cent, 20) = part),
            ends AS (
                SELECT min(cost) AS below, max(cost) AS above FROM placed
                WHERE start <= ceil((SELECT place FROM wanted))
                  AND start + n > floor((SELECT place FROM wanted))),
            threshold AS (
                SELECT below + ((SELECT place FROM wanted) - floor((SELECT place FROM wanted))) * (above - below)
                       AS cost
                FROM ends)
            SELECT encounter_id, patient_id, age, age_group, primary_condition, payer_type,
                   department, admit_date, length_of_stay, cost_per_encounter, readmitted_30d
            FROM {encounters} JOIN {patients} USING (patient_id)
            WHERE CAST(cost_per_encounter AS DOUBLE) > (SELECT cost FROM threshold)
            ORDER BY cost_per_encounter DESC, encounter_id""",
    }
