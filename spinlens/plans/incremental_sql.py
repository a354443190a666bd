"""DuckDB statements of the incremental jobs' final results (see operators.base_sql)."""

from spinlens.operators import prepare_sql
from spinlens.operators.base_sql import ctes

# After both runs the merged cells equal the daily cells of every wide game built at once.
UPSERT_DAILY_MARTS = ctes("normal") + """
SELECT play_date AS date, game_id, domain, COUNT(DISTINCT player_id) AS player_count, AVG(rtp) AS avg_rtp,
       SUM(total_bet) AS total_bet, AVG(avg_bet) AS avg_bet, SUM(spins) AS total_spins
FROM normal GROUP BY play_date, game_id, domain"""

# Rolling first days forward date by date ends with exactly the first days.
FIRST_DAY_ROLLFORWARD = prepare_sql.FIRST_DAYS
