SELECT row_seq, product, safetyreportid, safetyreportversion, version_date, receivedate, serious,
    patient_patientonsetage, patient_patientsex, occurcountry, patient_reaction_reactionmeddrapt,
    patient_reaction_reactionoutcome
FROM newest_rows
