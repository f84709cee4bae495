SELECT symbol, latest_status, latest_at, latest_message AS message FROM fetch_report
WHERE latest_status IN ('error', 'empty')
