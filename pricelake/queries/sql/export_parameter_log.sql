SELECT security_id, parameter_id, parameter_value FROM security_parameter_log
