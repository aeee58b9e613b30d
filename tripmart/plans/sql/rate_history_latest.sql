{_rates_latest}
