SELECT * FROM students
WHERE contains(idstudent, 'Hà') OR contains(namestudent, 'Hà') OR contains(phonenumber, 'Hà')
   OR contains(address, 'Hà') OR contains(idclass, 'Hà')
