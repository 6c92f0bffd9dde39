'[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}][\x{FE0F}\x{200D}]*'
