SELECT * FROM {opened_settings@third}
