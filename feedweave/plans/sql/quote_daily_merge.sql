-- Distinct quote rows with the run's date.
select distinct cast(run_at as date) as run_day, title_fa, title_en, symbol, price_usdt, price_irr,
       delta_percentage, time, run_at
from quote_rows
