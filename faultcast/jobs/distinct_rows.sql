SELECT DISTINCT * FROM disk_smart_log
