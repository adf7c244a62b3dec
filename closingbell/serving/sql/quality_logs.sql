FROM quality_log WHERE status = 'FAIL' ORDER BY checked_at DESC NULLS FIRST, id DESC LIMIT 20
