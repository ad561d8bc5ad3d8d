SELECT log_file, line_no, line_text FROM audit_log
