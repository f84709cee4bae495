SELECT symbol, latest_status, latest_at, attempts, errors, empties, last_ok_at FROM fetch_report
